import sys

from quarterlens.cli import main

if __name__ == "__main__":
    sys.exit(main())
