import sys

from tillworks.cli import main

sys.exit(main())
