-- The holes between neighbouring frames of a strip.
SELECT
    observation_id, track,
    lag(frame) OVER strip + 1 AS first_missing,
    frame - 1 AS last_missing,
    frame::BIGINT - lag(frame) OVER strip - 1 AS missing_frames
FROM scene
WHERE track IS NOT NULL AND frame IS NOT NULL
WINDOW strip AS (PARTITION BY observation_id, track ORDER BY frame)
QUALIFY missing_frames > 0
