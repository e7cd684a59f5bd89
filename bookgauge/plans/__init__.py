"""The nine models that are built from the extract, and the jobs that build and publish them."""
