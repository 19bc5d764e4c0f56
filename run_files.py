"""Start the file run; see ``hushflow/plans/file_run.py`` for its arguments."""

from hushflow.plans.file_run import main

if __name__ == "__main__":
    main()
