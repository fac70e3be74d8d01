"""Run with `python -m tarnflow`, or pass this file to spark-submit."""

from tarnflow.cli import main

if __name__ == "__main__":
    main()
