import sys

from millrace.llm.commands import main

if __name__ == "__main__":
    sys.exit(main())
