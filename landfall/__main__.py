from landfall.cli import main

raise SystemExit(main())
