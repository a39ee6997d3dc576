-- uses: day_spine
SELECT date_day, priority,
       count(*) FILTER (submitted_at::DATE = date_day) AS opened,
       count(*) FILTER (closed_at::DATE = date_day) AS closed,
       count(*) FILTER (submitted_at::DATE <= date_day AND coalesce(closed_at::DATE > date_day, true)) AS backlog
FROM (SELECT priority, submitted_at, closed_at, unnest((SELECT list(date_day) FROM day_spine)) AS date_day
      FROM support_tickets
      WHERE coalesce(closed_at, submitted_at) >= submitted_at)
GROUP BY ALL
