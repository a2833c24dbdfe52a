"""Training-data preparation: deduplication, filtering, decontamination, mixing and token counts."""
