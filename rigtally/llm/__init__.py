"""Text corpus preprocessing for language model training.

- Document scoring and classification: ``quality``, ``language``, ``licenses``, ``token_counts``.
- Deduplication: ``boilerplate`` (lines), ``substrings`` (passages), ``simhash`` (documents).
- Benchmark decontamination: ``decontamination``.
- Training data assembly: ``mixing`` and ``chat``.

``queries`` applies each operator to the tables in an input directory, and ``jobs`` writes the
results. The rest of the library does not depend on this package.
"""

from pyspark import cloudpickle

import rigtally

# Pickle task code by value so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(rigtally)
