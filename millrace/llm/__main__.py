from millrace.cli import main
from millrace.llm.catalog import JOBS

main(jobs=JOBS, program="millrace.llm")
