"""Makes the package runnable with `python -m fundloom` and with `spark-submit`."""

from fundloom.cli import main

if __name__ == "__main__":
    main()
