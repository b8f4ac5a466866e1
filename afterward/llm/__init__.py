"""Text corpus preprocessing for LLM training: filtering, deduplication, scrubbing, packing and storage."""

from afterward.session import register_module_by_value

register_module_by_value(__name__)
