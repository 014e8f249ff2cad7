from pointstream.cli import main

main()
