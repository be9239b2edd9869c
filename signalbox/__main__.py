"""Entry point for ``python -m signalbox`` and ``spark-submit``."""

from signalbox.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
