-- Lifecycle events of managed job containers (copies kept).
SELECT seq, Action AS action, Actor.ID AS container_id, Actor.Attributes['name'] AS name
FROM docker_events
WHERE Type = 'container'
  AND Actor.Attributes['io.jobhub.role'] = 'jobstep'
  AND Action IN ('create', 'start', 'die', 'kill', 'oom', 'destroy')
