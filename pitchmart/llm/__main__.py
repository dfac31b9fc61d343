"""`python -m pitchmart.llm JOB DATA_DIR` applies one operator to a corpus."""

from pitchmart.cli import main

if __name__ == "__main__":
    main(modules=["llm.queries"])
