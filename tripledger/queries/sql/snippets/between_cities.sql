SELECT *, @fold(origin) AS source, @fold(destination) AS target FROM $1
WHERE source <> '' AND target <> '' AND source <> target
