"""``python -m wardcast.llm JOB --data-dir FOLDER [options]``"""

import sys

from wardcast.cli import find_module_jobs, main
from wardcast.llm import jobs

if __name__ == "__main__":
    sys.exit(main(available=find_module_jobs(jobs)))
