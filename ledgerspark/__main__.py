"""``python -m ledgerspark ...`` runs the command line (see ``ledgerspark.cli``)."""

from ledgerspark.cli import main

main()
