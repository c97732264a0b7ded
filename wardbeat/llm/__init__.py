"""Text corpus preprocessing for language model training: filtering, deduplication, tokenization and packing."""

from wardbeat.operators.arrow_groups import register_pickle_by_value

register_pickle_by_value(__name__)
