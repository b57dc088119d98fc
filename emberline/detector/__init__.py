"""Spark implementations of the isolation forest detector (Liu, Ting and Zhou, 2008) and the failure classifier."""
