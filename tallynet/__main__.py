from tallynet.cli import main

main()
