"""CLI entry point. Run ``python -m sitewarden`` or pass this file to ``spark-submit``."""

from sitewarden.cli import main

main()
