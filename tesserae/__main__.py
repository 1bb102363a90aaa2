"""``python -m tesserae <job> ...`` runs a command-line job (see ``tesserae.jobs``)."""

from tesserae.jobs import main

main()
