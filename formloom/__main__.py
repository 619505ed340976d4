import sys

from formloom.cli import main

sys.exit(main())
