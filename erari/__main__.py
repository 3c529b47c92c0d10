import sys

from erari.cli import main

sys.exit(main())
