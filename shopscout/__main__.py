"""Entry point for ``python -m shopscout`` and spark-submit."""

from shopscout.cli import main

if __name__ == "__main__":
    main()
