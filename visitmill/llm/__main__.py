from visitmill.cli import find_module_jobs, main
from visitmill.llm import jobs

main(jobs=find_module_jobs(jobs))
