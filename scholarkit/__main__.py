from scholarkit.cli import main

main()
