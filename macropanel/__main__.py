import sys

from macropanel.cli import main

sys.exit(main())
