"""Preparation of text corpora for language-model training.

Every module holds one operator that takes and returns DataFrames:

=====================  ====================================================
``near_duplicates``    classes of documents with nearly the same text
``fixity``             comparison of archive replicas down to damaged records
``language``           language of each document
``quality_rules``      rule cascade that drops junk
``token_counts``       exact token counts of texts and of their prefixes
``toxicity``           insult detector
``pii``                personal data and the terms that give it away
``decontamination``    documents that contain benchmark passages
``packing``            training sequences of a fixed length
``quality_ranking``    quality score learned from preference pairs
``phrases``            word sequences that belong together, by language
``fill_in_middle``     texts rearranged for training on filling gaps
``mixing``             a training mix that takes sources by weight
=====================  ====================================================

``queries`` applies them to the tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Executors need numpy, pandas, xxhash and tokenizers, but not this package:
# its functions travel with the tasks that run them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
