-- Streamed records end like the same records loaded in one batch.
${apply_zone_batches}
