"""Vocabularies of the job-telemetry model."""

# The steps that run a container, in workflow order.
STEPS = ["copy", "plugin", "upload", "delete"]

# Workflow stages as shown to users: the container steps, then the two
# bookkeeping stages.
STAGES = ["copy", "plugin", "upload", "delete", "cleanup", "completed"]

OK = "finishedSuccessfully"
ERR = "finishedWithError"
UNDEFINED = "undefined"
NOT_STARTED = "notStarted"
STARTED = "started"

# Statuses that end a step.
TERMINAL = [OK, ERR, UNDEFINED]

# Every status a status event may carry: the five base ones and the
# confirmation twins of the terminal ones.
STATUSES = [NOT_STARTED, STARTED, OK, ERR, UNDEFINED] + [f"confirmed_{s}" for s in TERMINAL]

CONFIRMED_PREFIX = "confirmed_"

# Workflow verdicts.
VERDICTS = [OK, ERR, "failed"]

# Container-name suffixes that name the step; no suffix means the plugin step.
NAME_SUFFIXES = {"-copy": "copy", "-upload": "upload", "-delete": "delete"}

# Label keys: role marker and step type, Docker form and Kubernetes form.
DOCKER_ROLE_LABEL = "io.jobhub.role"
K8S_ROLE_LABEL = "jobhub.io/role"
ROLE_VALUE = "jobstep"
DOCKER_TYPE_LABEL = "io.jobhub.job_type"
K8S_TYPE_LABEL = "jobhub.io/job-type"

# Docker container actions that carry lifecycle information.
DOCKER_ACTIONS = ["create", "start", "die", "kill", "oom", "destroy"]

# Waiting reasons that mean a pod will never start on its own.
POD_FAILURE_REASONS = [
    "ImagePullBackOff",
    "ErrImagePull",
    "InvalidImageName",
    "CreateContainerConfigError",
    "CreateContainerError",
]

# Submission defaults for absent fields.
SUBMISSION_DEFAULTS = {
    "type": "ds",
    "cpu_limit": 1000,
    "memory_limit": 300,
    "gpu_limit": 0,
    "number_of_workers": 1,
}
DEFAULT_AUID = "cube"

# Stream pipelines and their retention limits (rows kept per shard).
RETENTION_LIMITS = {"status": 1_000_000, "logs": 5_000_000, "workflow": 100_000}
PIPELINES = ["status", "logs", "workflow"]
NUM_SHARDS = 8
