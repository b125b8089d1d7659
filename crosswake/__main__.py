from crosswake.cli import main

main()
