"""CLI entry point. Run `python -m panelcast`, or pass this file to spark-submit."""

from panelcast.cli import main

if __name__ == "__main__":
    main()
