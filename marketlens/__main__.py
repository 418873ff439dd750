"""Entry point for ``python -m marketlens`` and spark-submit."""

from marketlens.cli import main

if __name__ == "__main__":
    main()
