from cloud_estate.llm.cli import main

main()
