"""Entry point for the corpus CLI, run with `python -m voltwarden.llm` or spark-submit."""

from voltwarden.llm.cli import main

if __name__ == "__main__":
    main()
