"""Entry point for ``python -m tenantlens`` and ``spark-submit``."""

from tenantlens.cli import main

if __name__ == "__main__":
    main()
