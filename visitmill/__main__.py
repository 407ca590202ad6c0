from visitmill.cli import main

main()
