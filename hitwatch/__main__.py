"""Entry point for `python -m hitwatch` and for spark-submit."""

from hitwatch.cli import main

if __name__ == "__main__":
    main()
