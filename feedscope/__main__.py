from feedscope.cli import main

main()
