from paytally.cli import main

raise SystemExit(main())
