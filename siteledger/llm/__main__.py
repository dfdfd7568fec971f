from siteledger.cli import main
from siteledger.llm import queries

main(modules=[queries])
