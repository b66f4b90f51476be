-- uses: document_passes
SELECT race_id, driver_index, lap, cp, (ticks - countdown) / 10000 AS race_time, nullif(sectors[cp + 1], -1) AS sector,
    (flags & 1) <> 0 AS collision, (flags & 2) <> 0 AS draft
FROM document_passes
