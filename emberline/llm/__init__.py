"""Text corpus preparation for language-model training: filtering, deduplication, mixing and tokenisation.

The rest of the library does not depend on this package. Its operators follow these conventions:

* Documents are rows with an integer ``doc_id`` and a ``text`` column. Null text is treated as empty.
* IDs may be null or duplicated. When selecting the smallest ID, nulls sort last.
* Extra columns do not affect an operator. Any that share a name with an output column are overwritten.
* Empty input produces an empty result with the usual schema.
* Documents are processed whole, so a task's memory usage scales with its longest document.
* Inputs may be evaluated more than once, so they must be deterministic.
"""
