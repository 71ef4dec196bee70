"""Text corpus preprocessing for language model training.

Each operator is a module of DataFrame transformations. The array code that runs inside
their tasks is in :mod:`signalstate.llm.kernels`, and :mod:`signalstate.llm.jobs` applies the
operators to a folder of tables. Nothing else in the library depends on this package.

Unless an operator documents otherwise:

* null text is treated as an empty string, and text is never truncated;
* ids are only passed through, so they may be null or duplicated;
* other input columns pass through, unless replaced by an output column of the same name;
* empty input produces an empty result with the usual schema.
"""
