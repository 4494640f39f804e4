import sys

from ledgerspark.cli import main

sys.exit(main())
