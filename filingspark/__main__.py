"""``python -m filingspark JOB DATA_DIR``: see :mod:`filingspark.cli`."""

import sys

from filingspark.cli import main

sys.exit(main())
