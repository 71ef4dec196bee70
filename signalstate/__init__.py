"""Event history, latest state and fleet analytics for vehicles that send one signal per event.

* :mod:`signalstate.functions` provides column expressions.
* :mod:`signalstate.operators` and :mod:`signalstate.models` provide DataFrame transformations.
* :mod:`signalstate.sources` reads and writes logs and tables.
* :mod:`signalstate.streaming` contains the streaming jobs and the ingestion application.
* :mod:`signalstate.plans` composes these into jobs that run on a folder of tables.
"""
