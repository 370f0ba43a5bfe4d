"""Entry point for `python -m quillmeter` and `spark-submit`."""

import sys

from quillmeter.cli import main

if __name__ == "__main__":
    sys.exit(main())
