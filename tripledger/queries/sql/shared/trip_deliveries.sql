@typed_trips(raw_trips)
