"""Command line: ``python -m coilyard.llm JOB DATA_DIR [options]``."""

from coilyard.__main__ import main
from coilyard.llm import jobs

if __name__ == "__main__":
    main(offered={name: getattr(jobs, name) for name in jobs.__all__})
