from reelrank.cli import main

main()
