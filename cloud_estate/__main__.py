from cloud_estate.cli import main

main()
