"""Entry point for ``python -m signalstate`` and ``spark-submit``."""

from signalstate.cli import main

if __name__ == "__main__":
    main()
