-- Each scene against all completed earlier passes over its track and frame.
SELECT
    s.id, s.track, s.frame, s.cycle_number,
    earlier.id AS reference_id,
    s.cycle_number::BIGINT - earlier.cycle_number AS cycle_gap
FROM scene s
LEFT JOIN scene earlier ON earlier.track = s.track AND earlier.frame = s.frame
    AND earlier.cycle_number < s.cycle_number
    AND lower(earlier.producerslc_gen_status) = 'completed'
WHERE s.track IS NOT NULL AND s.frame IS NOT NULL AND s.cycle_number IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY s.id
    ORDER BY earlier.cycle_number DESC, earlier.scene_start_time DESC NULLS LAST, earlier.id DESC
)
