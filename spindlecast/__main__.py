import sys

from spindlecast.cli import main

sys.exit(main())
