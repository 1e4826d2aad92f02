SELECT trace_type, lateness_s, count(*) AS traces, count(*) FILTER (behind_us > lateness_s * 1e6) AS too_late,
    too_late / count(*) AS lost_share
FROM (
    SELECT *, unnest([60, 300, 3600, 21600, 86400, 172800]) AS lateness_s
    FROM (SELECT trace_type, max(ts) OVER (ORDER BY seq) - ts AS behind_us FROM good_traces)
)
GROUP BY trace_type, lateness_s
