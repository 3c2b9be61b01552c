"""``python -m wayfarer <job> <folder> ...`` runs one job; see :mod:`wayfarer.cli`."""

import sys

from wayfarer.cli import main

sys.exit(main())
