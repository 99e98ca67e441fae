from tillworks.cli import main
from tillworks.jobs import get_module_jobs
from tillworks.llm import queries

if __name__ == "__main__":
    main(jobs=get_module_jobs(queries))
