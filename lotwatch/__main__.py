import sys

from lotwatch.cli import main

sys.exit(main())
