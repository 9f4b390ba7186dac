"""Load definitions, destinations and the orchestration of whole loads."""
