from tidemart.cli import main

main()
