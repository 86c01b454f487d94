"""Prepare text for training language models: extract, filter, deduplicate, mix and shard it.

Document operators expect an integer ``doc_id`` and a ``text`` column. They select only the columns
they need, so other columns may have any name. The rest of the library does not depend on this
subpackage.
"""
