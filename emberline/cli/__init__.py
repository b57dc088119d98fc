"""The ``emberline`` CLI. Each subcommand is a plain function whose signature declares its arguments."""
