"""Apply one corpus operator to a Parquet table: ``python -m flintmill.llm --help``."""

from flintmill.llm.cli import main

if __name__ == "__main__":
    main()
