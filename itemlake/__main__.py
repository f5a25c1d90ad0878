import sys

from itemlake.cli import main

sys.exit(main())
