"""Entry point for ``python -m tapeloom`` and ``spark-submit``."""

from tapeloom.cli import main

if __name__ == "__main__":
    main()
